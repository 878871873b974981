WITH lines AS (
    SELECT DISTINCT registro_id, formulario_id, establecimiento, tipo_establecimiento, zona, fecha,
           glosa_causa, total, edad_0, edad_1_4, edad_5_14, edad_15_64, edad_65_mas, correccion_id
    FROM corrected
    WHERE establecimiento IS NOT NULL AND year(fecha) BETWEEN 2019 AND 2025 AND total >= 0
      AND coalesce(edad_0::BIGINT + edad_1_4 + edad_5_14 + edad_15_64 + edad_65_mas = total, true)
), causes AS (
    SELECT *, sum(total) OVER (PARTITION BY formulario_id, glosa_norm) AS wording_total
    FROM lines JOIN label_key ON raw = glosa_causa JOIN edited_resolver USING (glosa_norm)
    WHERE codigo_tallo_cie11 <> 'OP00' AND NOT es_total
), kept AS (
    SELECT * FROM causes
    QUALIFY formulario_id IS NULL OR dense_rank() OVER (
        PARTITION BY formulario_id, codigo_tallo_cie11 ORDER BY wording_total DESC, glosa_norm) = 1
)
SELECT establecimiento, fecha, codigo_tallo_cie11, grupo_epidemiologico, grupo_gestion_red,
       precision_semantica, nombre_capitulo, riesgo_quiebre_serie, count(*) AS records,
       count(correccion_id) AS corrected, sum(total)::BIGINT AS visits
FROM kept GROUP BY ALL
