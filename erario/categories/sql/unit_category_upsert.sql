-- uses: listed_categories, category_crosswalk
SELECT sec_ejec, listed.categoria AS old_categoria,
       coalesce(official.categoria, listed.categoria) AS categoria,
       CASE WHEN listed.categoria IS NULL THEN 'inserted'
            WHEN official.categoria IS NULL THEN 'kept'
            WHEN listed.categoria = official.categoria THEN 'unchanged'
            ELSE 'updated' END AS action
FROM listed_categories AS listed
FULL JOIN category_crosswalk AS official USING (sec_ejec)
