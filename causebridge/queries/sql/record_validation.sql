SELECT registro_id, recibido_en, concat_ws(',',
           if(coalesce(glosa_norm, '') = '', 'no_label', NULL),
           if(establecimiento IS NULL, 'no_facility', NULL),
           if(year(fecha) BETWEEN 2019 AND 2025, NULL, 'bad_date'),
           if(total >= 0, NULL, 'bad_total'),
           if(edad_0::BIGINT + edad_1_4 + edad_5_14 + edad_15_64 + edad_65_mas <> total,
              'age_mismatch', NULL),
           if(row_number() OVER copies > 1, 'repeat', NULL)
       ) AS reasons
FROM curated
WINDOW copies AS (
    PARTITION BY registro_id, formulario_id, establecimiento, tipo_establecimiento, zona, fecha,
                 glosa_causa, total, edad_0, edad_1_4, edad_5_14, edad_15_64, edad_65_mas
    ORDER BY recibido_en
)
QUALIFY reasons <> ''
