SELECT module_name, count(*) AS row_count, count(*) - count(sec_ejec) AS null_units,
       count(*) FILTER (NOT regexp_matches(ano_doc, '^20([0-2][0-9]|30)')) AS bad_years,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(monto_recaudado) - count(amount) AS unreadable_amounts
FROM (SELECT *, number(monto_recaudado AS money) AS amount FROM income_lines)
GROUP BY ALL
