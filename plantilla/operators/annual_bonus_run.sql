-- The bonus table after merging the 2024 computation.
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
), fresh AS (
    SELECT b.* FROM bonus b
    WHERE NOT EXISTS (SELECT 1 FROM bono_14 s WHERE s.id_empleado = b.id_empleado AND s.anio = b.anio)
)
SELECT s.id_bono14, s.id_empleado, s.anio,
       coalesce(b.salario_promedio, s.salario_promedio) AS salario_promedio,
       coalesce(b.meses_trabajados, s.meses_trabajados) AS meses_trabajados,
       coalesce(b.monto_bono, s.monto_bono) AS monto_bono,
       CASE WHEN b.id_empleado IS NOT NULL THEN DATE '2024-06-30' ELSE s.fecha_calculo END AS fecha_calculo,
       s.fecha_pago, s.estado, s.observaciones
FROM bono_14 s LEFT JOIN bonus b ON b.id_empleado = s.id_empleado AND b.anio = s.anio
UNION ALL
SELECT (SELECT coalesce(max(id_bono14), 0) FROM bono_14) + row_number() OVER (ORDER BY id_empleado, anio) AS id_bono14,
       id_empleado, anio, salario_promedio, meses_trabajados, monto_bono, DATE '2024-06-30' AS fecha_calculo,
       CAST(NULL AS DATE) AS fecha_pago, 'calculado' AS estado, CAST(NULL AS VARCHAR) AS observaciones
FROM fresh
