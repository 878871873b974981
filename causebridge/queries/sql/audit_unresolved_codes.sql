SELECT glosa_original, codigo_tallo_cie11 FROM resolver
WHERE codigo_tallo_cie11 NOT IN ('OP00', '06', '11', '12', '21', '22')
  AND codigo_tallo_cie11 NOT IN (SELECT codigo_tallo FROM master)
