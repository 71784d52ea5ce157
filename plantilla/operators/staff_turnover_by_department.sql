-- Hires, exits and staff at the end of each month with either, by department.
WITH people AS (
    SELECT p.id_departamento, e.fecha_ingreso, CASE WHEN e.fecha_salida >= e.fecha_ingreso THEN e.fecha_salida END AS fecha_salida
    FROM empleados e LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
), months AS (
    SELECT id_departamento, date_trunc('month', fecha_ingreso) AS m FROM people
    UNION SELECT id_departamento, date_trunc('month', fecha_salida) FROM people WHERE fecha_salida IS NOT NULL
)
SELECT m.id_departamento, CAST(year(m.m) AS INTEGER) AS anio, CAST(month(m.m) AS INTEGER) AS mes,
       count(*) FILTER (WHERE date_trunc('month', p.fecha_ingreso) = m.m) AS altas,
       count(*) FILTER (WHERE date_trunc('month', p.fecha_salida) = m.m) AS bajas,
       count(*) FILTER (WHERE date_trunc('month', p.fecha_ingreso) <= m.m)
         - count(*) FILTER (WHERE date_trunc('month', p.fecha_salida) <= m.m) AS plantilla
FROM months m JOIN people p ON p.id_departamento IS NOT DISTINCT FROM m.id_departamento
GROUP BY m.id_departamento, m.m
