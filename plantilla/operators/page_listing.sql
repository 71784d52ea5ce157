-- Page 3 (25 rows) of the directory sorted by employee code.
WITH ranked AS (
    SELECT id_empleado, codigo_empleado,
           row_number() OVER (ORDER BY lower(strip_accents(rtrim(codigo_empleado))), id_empleado) AS posicion
    FROM empleados
    WHERE estado <> 'finiquitado'
)
SELECT * FROM ranked WHERE posicion BETWEEN 51 AND 75
