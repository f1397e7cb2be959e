-- uses: stage_survey_early, stage_survey_late
-- One row per staged filing and question of its edition.
WITH whole AS (
    SELECT idmunici, anio, ccdd, ccpp, ccdi, tipomuni, question, coalesce(answer, '') AS answer
    FROM stage_survey_early UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS('^p[0-9]')))
    UNION ALL
    SELECT idmunici, anio, ccdd, ccpp, ccdi, '', question, coalesce(answer, '')
    FROM stage_survey_late UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS('^p[0-9]')))
)
SELECT *, left(question, 100) AS nombre_campo, left(answer, 300) AS valor FROM whole
