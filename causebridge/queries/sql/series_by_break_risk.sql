SELECT date_trunc('month', fecha)::DATE AS month_start, grupo_gestion_red, riesgo_quiebre_serie,
       count(*) AS records, coalesce(sum(total), 0)::BIGINT AS visits
FROM clinical GROUP BY ALL
