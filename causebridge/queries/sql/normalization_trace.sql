SELECT raw AS text_0, count(*) AS records, text_1, text_2, text_3, text_4, glosa_norm AS text_5
FROM emergency_records JOIN normalized ON raw = glosa_causa GROUP BY ALL
