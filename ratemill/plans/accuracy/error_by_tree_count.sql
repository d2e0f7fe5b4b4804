-- uses: candidate_model AS scored_models, rated_pairs
WITH staged AS (
    SELECT x, trees_used,
           list_reduce(terms[:trees_used + 1], lambda total, term: total + term) AS rate
    FROM (SELECT *, unnest(range(len(terms)))::INTEGER AS trees_used FROM predicted)
)
SELECT trees_used, count(*) AS pairs, avg(pow(actual - rate, 2)) AS mse
FROM rated_pairs JOIN staged USING (x) GROUP BY trees_used
