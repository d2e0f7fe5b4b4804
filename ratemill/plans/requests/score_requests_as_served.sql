-- uses: usable_models AS scored_models, valid_requests AS model_inputs, predicted
WITH assigned AS (
    SELECT *, (SELECT model_name FROM scored_models WHERE serving_from <= received_at
               ORDER BY serving_from DESC, model_name DESC LIMIT 1) AS model_name
    FROM parsed_requests
)
SELECT request_id, model_name, pred_int_rate,
       coalesce(error, if(model_name IS NULL, 'no_model', NULL)) AS error
FROM assigned LEFT JOIN predicted USING (model_name, x)
