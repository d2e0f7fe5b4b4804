-- The models that `predicted` applies.
SELECT * FROM rate_models WHERE model_name = 'live'
