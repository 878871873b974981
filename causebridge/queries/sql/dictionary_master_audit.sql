SELECT * FROM (
    SELECT glosa_norm, unnest([
        if(precision_semantica = 'Exacta' AND codigo_tallo IS NULL, 'exact_without_stem', NULL),
        if(NOT es_hoja, 'not_leaf', NULL),
        if(m.es_residual <> r.es_residual, 'residual_mismatch', NULL),
        if(riesgo_quiebre_serie = 'Bajo' AND capitulo <> old_chapter, 'unflagged_break', NULL)
    ]) AS finding, codigo_tallo_cie11
    FROM resolver r LEFT JOIN old_chapters USING (grupo_gestion_red)
    LEFT JOIN master m ON codigo_tallo = codigo_tallo_cie11
) WHERE finding IS NOT NULL
