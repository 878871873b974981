SELECT legacy_code, codigo_tallo_cie11, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY legacy_code) AS share
FROM (
    SELECT codigo_tallo_cie11, unnest(list_distinct(
               regexp_extract_all(glosa_causa, '[A-Z]\d\d(\.\d)?(-[A-Z]\d\d(\.\d)?)?')
           )) AS legacy_code
    FROM curated WHERE codigo_tallo_cie11 IS NOT NULL
) GROUP BY 1, 2
