SELECT registro_id, formulario_id, establecimiento, fecha, glosa_causa, total, codigo_tallo_cie11,
       grupo_epidemiologico, grupo_gestion_red, precision_semantica, riesgo_quiebre_serie
FROM clinical
