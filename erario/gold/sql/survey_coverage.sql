-- uses: mart_survey
SELECT departamento, count(*) AS answers, count(*) FILTER (es_afirmativo) AS affirmative,
       avg(es_afirmativo::int) AS cobertura
FROM mart_survey
GROUP BY ALL
