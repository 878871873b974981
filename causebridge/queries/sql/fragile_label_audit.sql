SELECT * FROM (
    SELECT raw AS glosa_causa, glosa_norm, records,
           regexp_matches(raw, '[A-Za-z0-9]') AND glosa_norm = '' AS erased,
           regexp_matches(text_4, '[A-Za-z]\z')
               AND regexp_matches(substr(text_3, length(text_4) + 1), '^[A-Z]') AS cut_in_word,
           regexp_matches(glosa_norm, '[()]') AS stray_parenthesis,
           regexp_matches(glosa_norm, '^[.\-]|\([^\n]*\)|[A-Z][0-9][0-9][^\n]*\z') AS unstable
    FROM (SELECT glosa_causa AS raw, count(*) AS records FROM emergency_records GROUP BY ALL)
    JOIN normalized USING (raw)
) WHERE erased OR cut_in_word OR stray_parenthesis OR unstable
