-- Employees with no usable payroll row for the 2024 annual bonus.
WITH period AS (
    SELECT id_empleado, count(*) AS filas,
           count(*) FILTER (WHERE bonificacion_decreto IS NOT NULL) AS usables
    FROM nomina
    WHERE anio = 2024 OR (anio = 2023 AND mes >= 7)
    GROUP BY id_empleado
)
SELECT e.id_empleado, CAST(2024 AS INTEGER) AS anio,
       CASE WHEN p.filas IS NULL THEN 'sin_nomina' ELSE 'sin_bonificacion' END AS motivo
FROM empleados e LEFT JOIN period p ON p.id_empleado = e.id_empleado
WHERE p.filas IS NULL OR p.usables = 0
