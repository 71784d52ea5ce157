-- New-employee requests admitted one at a time in arrival order.
WITH RECURSIVE requests AS (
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
), crear AS (
    SELECT row_number() OVER (ORDER BY seq) AS i, n.*,
           lower(strip_accents(rtrim(codigo_empleado))) AS k_code,
           lower(strip_accents(rtrim(dpi))) AS k_dpi,
           (id_puesto IS NOT NULL AND id_puesto NOT IN (SELECT id_puesto FROM puestos)) AS pos_bad
    FROM normalized n WHERE accion = 'crear'
), walk(i, codes, dpis, created, seq, resultado) AS (
    SELECT 0,
           (SELECT list(lower(strip_accents(rtrim(codigo_empleado)))) FROM empleados),
           (SELECT list(lower(strip_accents(rtrim(dpi)))) FROM empleados),
           0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT c.i,
           CASE WHEN o.ok THEN list_append(w.codes, c.k_code) ELSE w.codes END,
           CASE WHEN o.ok THEN list_append(w.dpis, c.k_dpi) ELSE w.dpis END,
           w.created + CASE WHEN o.ok THEN 1 ELSE 0 END,
           c.seq,
           CASE WHEN NOT c.valido THEN 'dato_invalido'
                WHEN list_contains(w.codes, c.k_code) THEN 'codigo_duplicado'
                WHEN list_contains(w.dpis, c.k_dpi) THEN 'dpi_duplicado'
                WHEN c.pos_bad THEN 'puesto_desconocido'
                ELSE 'creado' END
    FROM walk w
    JOIN crear c ON c.i = w.i + 1
    CROSS JOIN LATERAL (SELECT c.valido AND NOT list_contains(w.codes, c.k_code)
                               AND NOT list_contains(w.dpis, c.k_dpi) AND NOT c.pos_bad AS ok) o
), decided AS (
    SELECT w.seq, w.resultado,
           CASE WHEN w.resultado = 'creado' THEN (SELECT max(id_empleado) FROM empleados) + w.created END AS id_empleado
    FROM walk w WHERE w.i > 0
)
SELECT d.seq, d.id_empleado, c.codigo_empleado, d.resultado FROM decided d JOIN crear c ON c.seq = d.seq
