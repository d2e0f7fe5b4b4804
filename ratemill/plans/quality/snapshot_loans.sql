-- uses: snapshot_model_inputs
SELECT *, run_date AS part FROM snapshot_model_inputs
