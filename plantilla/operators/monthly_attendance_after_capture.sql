-- Monthly attendance per employee over the attendance table after capture.
WITH posts AS (
    SELECT DISTINCT * FROM attendance_submissions
), trimmed AS (
    SELECT *,
           trim(hora_entrada, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS te,
           trim(hora_salida, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS tx
    FROM posts
), parsed AS (
    SELECT *,
           CASE WHEN te IS NULL OR te IN ('', '0') THEN NULL
                WHEN regexp_full_match(te, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?')
                 AND CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) <= 23
                 AND CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) <= 59
                 AND coalesce(CAST(nullif(regexp_extract(te, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0) <= 59
                THEN CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(te, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) * 60
                   + coalesce(CAST(nullif(regexp_extract(te, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0)
           END AS e_sec,
           CASE WHEN tx IS NULL OR tx IN ('', '0') THEN NULL
                WHEN regexp_full_match(tx, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?')
                 AND CAST(regexp_extract(tx, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) <= 23
                 AND CAST(regexp_extract(tx, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) <= 59
                 AND coalesce(CAST(nullif(regexp_extract(tx, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0) <= 59
                THEN CAST(regexp_extract(tx, '^([0-9]{1,2}):([0-9]{2})', 1) AS INTEGER) * 3600
                   + CAST(regexp_extract(tx, '^([0-9]{1,2}):([0-9]{2})', 2) AS INTEGER) * 60
                   + coalesce(CAST(nullif(regexp_extract(tx, ':([0-9]{2}):([0-9]{2})$', 2), '') AS INTEGER), 0)
           END AS x_sec
    FROM trimmed
), judged AS (
    SELECT *,
           CASE WHEN (e_sec IS NULL AND NOT (te IS NULL OR te IN ('', '0')))
                  OR (x_sec IS NULL AND NOT (tx IS NULL OR tx IN ('', '0'))) THEN 'hora_invalida'
                WHEN id_empleado IS NULL OR id_empleado NOT IN (SELECT id_empleado FROM empleados) THEN 'empleado_desconocido'
                WHEN fecha IS NULL THEN 'fecha_nula'
                WHEN estado IS NOT NULL AND lower(rtrim(estado)) NOT IN
                     ('presente', 'ausente', 'tardanza', 'permiso', 'vacaciones', 'enfermedad') THEN 'estado_invalido'
           END AS motivo
    FROM parsed
), accepted AS (
    SELECT *, CAST(floor(abs(x_sec - e_sec) / 60) AS BIGINT) AS m
    FROM judged WHERE motivo IS NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id_empleado, fecha ORDER BY seq DESC) AS rn,
           min(seq) OVER (PARTITION BY id_empleado, fecha) AS first_seq,
           first_value(submitted_at) OVER (PARTITION BY id_empleado, fecha ORDER BY seq) AS first_submitted_at
    FROM accepted
), per_key AS (
    SELECT id_empleado, fecha, e_sec AS hora_entrada, x_sec AS hora_salida, m,
           coalesce(trim(observaciones, ' ' || chr(9) || chr(10) || chr(13)), '') AS observaciones,
           lower(rtrim(estado)) AS estado, first_seq, first_submitted_at
    FROM ranked WHERE rn = 1
), changes AS (
    SELECT CASE WHEN s.id_asistencia IS NOT NULL THEN 'actualizado' ELSE 'insertado' END AS accion,
           coalesce(s.id_asistencia,
                    (SELECT coalesce(max(id_asistencia), 0) FROM asistencia)
                    + k.first_seq - (SELECT coalesce(min(seq), 0) FROM attendance_submissions) + 1) AS id_asistencia,
           k.id_empleado, k.fecha,
           CAST(k.hora_entrada AS INTEGER) AS hora_entrada,
           CAST(k.hora_salida AS INTEGER) AS hora_salida,
           CAST(CAST((200 * k.m + 60) // 120 AS DECIMAL(8, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(4, 2)) AS horas_trabajadas,
           CAST(coalesce(CAST((200 * greatest(k.m - 480, 0) + 60) // 120 AS DECIMAL(8, 0)) * CAST(0.01 AS DECIMAL(3, 2)), 0) AS DECIMAL(4, 2)) AS horas_extra,
           k.observaciones, k.estado,
           CASE WHEN s.id_asistencia IS NOT NULL THEN s.fecha_registro ELSE k.first_submitted_at END AS fecha_registro
    FROM per_key k
    LEFT JOIN asistencia s ON s.id_empleado = k.id_empleado AND s.fecha = k.fecha
), new_table AS (
    SELECT c.id_asistencia, c.id_empleado, c.fecha, c.hora_entrada, c.hora_salida,
           c.horas_trabajadas, c.horas_extra, c.observaciones, c.estado, c.fecha_registro
    FROM changes c
    UNION ALL
    SELECT s.id_asistencia, s.id_empleado, s.fecha, s.hora_entrada, s.hora_salida,
           s.horas_trabajadas, s.horas_extra, s.observaciones, s.estado, s.fecha_registro
    FROM asistencia s
    WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.id_empleado = s.id_empleado AND c.fecha = s.fecha)
)
SELECT a.id_empleado,
       e.nombres || ' ' || e.apellidos AS empleado,
       CAST(year(a.fecha) AS INTEGER) AS anio,
       CAST(month(a.fecha) AS INTEGER) AS mes,
       count(*) AS dias_registrados,
       count(*) FILTER (WHERE a.estado = 'presente') AS dias_presente,
       count(*) FILTER (WHERE a.estado = 'ausente') AS dias_ausente,
       count(*) FILTER (WHERE a.estado = 'permiso') AS dias_permiso,
       CAST(sum(a.horas_trabajadas) AS DECIMAL(26, 2)) AS total_horas_trabajadas,
       CAST(sum(a.horas_extra) AS DECIMAL(26, 2)) AS total_horas_extra
FROM new_table a
JOIN empleados e ON e.id_empleado = a.id_empleado
GROUP BY a.id_empleado, e.nombres, e.apellidos, year(a.fecha), month(a.fecha)
