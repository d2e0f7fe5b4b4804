SELECT * FROM rate_models WHERE model_name = 'candidate'
