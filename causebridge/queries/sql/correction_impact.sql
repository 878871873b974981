SELECT date_trunc('month', fecha)::DATE AS month_start, codigo_tallo_cie11,
       count(*) FILTER (correccion_id IS NULL) AS records_out, count(correccion_id) AS records_in,
       coalesce(sum(if(correccion_id IS NULL, -total, total)), 0)::BIGINT AS visits_change
FROM (
    SELECT * FROM curated SEMI JOIN last_corrections USING (registro_id)
    UNION ALL BY NAME
    SELECT * FROM corrected WHERE correccion_id IS NOT NULL
) GROUP BY ALL
