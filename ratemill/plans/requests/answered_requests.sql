-- uses: parsed_requests, valid_requests AS model_inputs, predicted
SELECT parsed_requests.*, pred_int_rate FROM parsed_requests LEFT JOIN predicted USING (x)
