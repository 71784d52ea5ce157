-- Annual bonus (Bono 14) for 2024 per employee with usable payroll.
WITH period AS (
    SELECT id_empleado,
           count(*) AS filas,
           count(*) FILTER (WHERE bonificacion_decreto IS NOT NULL) AS usables,
           sum(CAST((salario_ordinario + bonificacion_decreto) * 100 AS BIGINT))
               FILTER (WHERE bonificacion_decreto IS NOT NULL) AS suma_cents
    FROM nomina
    WHERE anio = 2024 OR (anio = 2023 AND mes >= 7)
    GROUP BY id_empleado
), computed AS (
    SELECT e.id_empleado, 2024 AS anio,
           (2 * p.suma_cents + p.usables) // (2 * p.usables) AS avg_cents,
           CASE WHEN year(e.fecha_ingreso) = 2024 THEN 13 - month(e.fecha_ingreso) ELSE 12 END AS meses
    FROM empleados e JOIN period p ON p.id_empleado = e.id_empleado
    WHERE p.usables > 0
), bonus AS (
    SELECT id_empleado, CAST(anio AS INTEGER) AS anio,
           CAST(CAST(avg_cents AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS salario_promedio,
           CAST(meses AS INTEGER) AS meses_trabajados,
           CAST(CAST((2 * avg_cents * meses + 12) // 24 AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS monto_bono
    FROM computed
)
SELECT * FROM bonus
