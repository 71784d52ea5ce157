-- Hours worked and overtime of each distinct post whose two times are readable.
WITH posts AS (
    SELECT DISTINCT seq, hora_entrada, hora_salida, observaciones FROM attendance_submissions
), trimmed AS (
    SELECT seq, observaciones,
           trim(hora_entrada, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS te,
           trim(hora_salida, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS ts
    FROM posts
), parsed AS (
    SELECT seq, observaciones,
           te IS NULL OR te IN ('', '0') AS e_missing,
           ts IS NULL OR ts IN ('', '0') AS s_missing,
           CASE WHEN regexp_full_match(te, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?')
                 AND CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) <= 23
                 AND CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) <= 59
                 AND coalesce(CAST(nullif(regexp_extract(te, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0) <= 59
                THEN CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) * 60
                   + coalesce(CAST(nullif(regexp_extract(te, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0)
           END AS e_sec,
           CASE WHEN regexp_full_match(ts, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?')
                 AND CAST(regexp_extract(ts, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) <= 23
                 AND CAST(regexp_extract(ts, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) <= 59
                 AND coalesce(CAST(nullif(regexp_extract(ts, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0) <= 59
                THEN CAST(regexp_extract(ts, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(ts, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) * 60
                   + coalesce(CAST(nullif(regexp_extract(ts, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0)
           END AS s_sec
    FROM trimmed
), usable AS (
    SELECT seq, observaciones,
           CASE WHEN e_missing THEN NULL ELSE e_sec END AS entrada_seg,
           CASE WHEN s_missing THEN NULL ELSE s_sec END AS salida_seg,
           CAST(floor(abs(s_sec - e_sec) / 60) AS BIGINT) AS m
    FROM parsed
    WHERE (e_missing OR e_sec IS NOT NULL) AND (s_missing OR s_sec IS NOT NULL)
)
SELECT seq,
       CAST(entrada_seg AS INTEGER) AS entrada_seg,
       CAST(salida_seg AS INTEGER) AS salida_seg,
       CAST(CAST((200 * m + 60) // 120 AS DECIMAL(8, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(4, 2)) AS horas_trabajadas,
       CAST(coalesce(CAST((200 * greatest(m - 480, 0) + 60) // 120 AS DECIMAL(8, 0)) * CAST(0.01 AS DECIMAL(3, 2)), 0) AS DECIMAL(4, 2)) AS horas_extra,
       coalesce(trim(observaciones, ' ' || chr(9) || chr(10) || chr(13)), '') AS observaciones
FROM usable
