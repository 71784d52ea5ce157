-- The latest edit request per employee, judged against the stored table.
WITH requests AS (
    SELECT DISTINCT * FROM employee_requests
), typed AS (
    SELECT seq, accion, id_empleado, submitted_at,
           coalesce(trim(codigo_empleado, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS codigo_empleado,
           coalesce(trim(nombres, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS nombres,
           coalesce(trim(apellidos, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS apellidos,
           coalesce(trim(dpi, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS dpi,
           coalesce(trim(nit, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS nit,
           coalesce(trim(telefono, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS telefono,
           coalesce(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS email,
           coalesce(trim(direccion, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS direccion,
           coalesce(trim(numero_igss, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS numero_igss,
           coalesce(trim(numero_irtra, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS numero_irtra,
           coalesce(trim(numero_cuenta_bancaria, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS numero_cuenta_bancaria,
           coalesce(trim(banco, ' ' || chr(9) || chr(10) || chr(13) || chr(11)), '') AS banco,
           CASE WHEN regexp_full_match(fecha_nacimiento, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_nacimiento AS DATE) END AS fecha_nacimiento,
           CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_ingreso AS DATE) END AS fecha_ingreso,
           CASE WHEN lower(sexo) = 'm' THEN 'M' WHEN lower(sexo) = 'f' THEN 'F' END AS sexo,
           CASE WHEN lower(estado_civil) IN ('soltero', 'casado', 'divorciado', 'viudo', 'union_hecho') THEN lower(estado_civil) END AS estado_civil,
           CASE WHEN regexp_full_match(id_puesto, '[0-9]+') THEN TRY_CAST(id_puesto AS BIGINT) END AS id_puesto,
           CASE WHEN regexp_full_match(salario_base, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(salario_base AS DECIMAL(10, 2)) END AS salario_base,
           CASE WHEN bonificacion_decreto IS NULL OR bonificacion_decreto IN ('', '0') THEN CAST(250.00 AS DECIMAL(10, 2)) ELSE CASE WHEN regexp_full_match(bonificacion_decreto, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(bonificacion_decreto AS DECIMAL(10, 2)) END END AS bonificacion_decreto
    FROM requests
    WHERE accion IN ('crear', 'editar')
), normalized AS (
    SELECT t.*,
           NOT (
               (NOT (q.fecha_nacimiento IS NULL OR q.fecha_nacimiento = '') AND t.fecha_nacimiento IS NULL) OR (NOT (q.fecha_ingreso IS NULL OR q.fecha_ingreso = '') AND t.fecha_ingreso IS NULL) OR (NOT (q.sexo IS NULL OR q.sexo = '') AND t.sexo IS NULL) OR (NOT (q.estado_civil IS NULL OR q.estado_civil = '') AND t.estado_civil IS NULL) OR (NOT (q.id_puesto IS NULL OR q.id_puesto = '') AND t.id_puesto IS NULL) OR (NOT (q.salario_base IS NULL OR q.salario_base = '') AND t.salario_base IS NULL)
               OR t.bonificacion_decreto IS NULL
               OR t.codigo_empleado = '' OR t.nombres = '' OR t.apellidos = '' OR t.dpi = ''
               OR t.fecha_ingreso IS NULL OR t.salario_base IS NULL
           ) AS valido
    FROM typed t JOIN requests q ON q.seq = t.seq
), latest AS (
    SELECT id_empleado, max(seq) AS seq FROM requests
    WHERE accion = 'editar' AND id_empleado IS NOT NULL GROUP BY id_empleado
), edits AS (
    SELECT n.*, l.id_empleado AS target FROM normalized n JOIN latest l ON l.seq = n.seq
)
SELECT x.target AS id_empleado, x.seq,
       CASE WHEN e.id_empleado IS NULL THEN 'id_desconocido'
            WHEN NOT x.valido THEN 'dato_invalido'
            WHEN EXISTS (SELECT 1 FROM empleados o WHERE o.id_empleado <> x.target
                         AND lower(strip_accents(rtrim(o.codigo_empleado))) = lower(strip_accents(rtrim(x.codigo_empleado)))) THEN 'codigo_duplicado'
            WHEN EXISTS (SELECT 1 FROM empleados o WHERE o.id_empleado <> x.target
                         AND lower(strip_accents(rtrim(o.dpi))) = lower(strip_accents(rtrim(x.dpi)))) THEN 'dpi_duplicado'
            WHEN x.id_puesto IS NOT NULL AND x.id_puesto NOT IN (SELECT id_puesto FROM puestos) THEN 'puesto_desconocido'
            ELSE 'actualizado' END AS resultado,
       (e.id_empleado IS NOT NULL AND x.valido
        AND NOT EXISTS (SELECT 1 FROM empleados o WHERE o.id_empleado <> x.target
                        AND lower(strip_accents(rtrim(o.codigo_empleado))) = lower(strip_accents(rtrim(x.codigo_empleado))))
        AND NOT EXISTS (SELECT 1 FROM empleados o WHERE o.id_empleado <> x.target
                        AND lower(strip_accents(rtrim(o.dpi))) = lower(strip_accents(rtrim(x.dpi))))
        AND NOT (x.id_puesto IS NOT NULL AND x.id_puesto NOT IN (SELECT id_puesto FROM puestos))
        AND (x.codigo_empleado IS DISTINCT FROM e.codigo_empleado OR x.nombres IS DISTINCT FROM e.nombres OR x.apellidos IS DISTINCT FROM e.apellidos OR x.dpi IS DISTINCT FROM e.dpi OR x.nit IS DISTINCT FROM e.nit OR x.telefono IS DISTINCT FROM e.telefono OR x.email IS DISTINCT FROM e.email OR x.direccion IS DISTINCT FROM e.direccion OR x.fecha_nacimiento IS DISTINCT FROM e.fecha_nacimiento OR x.sexo IS DISTINCT FROM e.sexo OR x.estado_civil IS DISTINCT FROM e.estado_civil OR x.numero_igss IS DISTINCT FROM e.numero_igss OR x.numero_irtra IS DISTINCT FROM e.numero_irtra OR x.numero_cuenta_bancaria IS DISTINCT FROM e.numero_cuenta_bancaria OR x.banco IS DISTINCT FROM e.banco OR x.id_puesto IS DISTINCT FROM e.id_puesto OR x.fecha_ingreso IS DISTINCT FROM e.fecha_ingreso OR x.salario_base IS DISTINCT FROM e.salario_base OR x.bonificacion_decreto IS DISTINCT FROM e.bonificacion_decreto)) AS cambio
FROM edits x LEFT JOIN empleados e ON e.id_empleado = x.target
