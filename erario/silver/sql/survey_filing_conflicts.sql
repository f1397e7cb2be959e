-- uses: survey_cells
SELECT idmunici, anio, question AS nombre_campo, count(DISTINCT answer) AS answers,
       min(answer) AS least_answer, max(answer) AS greatest_answer
FROM survey_cells
WHERE idmunici IS NOT NULL AND anio IS NOT NULL
GROUP BY idmunici, anio, question
HAVING answers > 1
