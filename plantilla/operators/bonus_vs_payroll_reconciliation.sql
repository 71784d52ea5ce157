-- Stored annual bonuses beside those that payroll gives, for every year on file.
WITH years AS (
    SELECT DISTINCT anio FROM bono_14
), pay AS (
    SELECT n.id_empleado, y.anio, count(*) AS n,
           sum(CAST((n.salario_ordinario + n.bonificacion_decreto) * 100 AS BIGINT)) AS cents
    FROM nomina n JOIN years y ON n.anio = y.anio OR (n.anio = y.anio - 1 AND n.mes >= 7)
    WHERE n.bonificacion_decreto IS NOT NULL
    GROUP BY ALL
), computed AS (
    SELECT p.id_empleado, p.anio, (2 * p.cents + p.n) // (2 * p.n) AS average,
           CASE WHEN year(e.fecha_ingreso) = p.anio THEN 13 - month(e.fecha_ingreso) ELSE 12 END AS months
    FROM pay p JOIN empleados e ON e.id_empleado = p.id_empleado
), amounts AS (
    SELECT id_empleado, anio,
           CAST(CAST((2 * average * months + 12) // 24 AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS amount
    FROM computed
)
SELECT coalesce(b.id_empleado, c.id_empleado) AS id_empleado, CAST(coalesce(b.anio, c.anio) AS INTEGER) AS anio,
       b.monto_bono AS monto_registrado, c.amount AS monto_calculado,
       CAST(b.monto_bono - c.amount AS DECIMAL(11, 2)) AS diferencia,
       CASE WHEN b.id_empleado IS NULL THEN 'sin_registro' WHEN c.amount IS NULL THEN 'sin_nomina'
            WHEN b.monto_bono = c.amount THEN 'coincide' ELSE 'difiere' END AS resultado
FROM bono_14 b FULL JOIN amounts c ON c.id_empleado = b.id_empleado AND c.anio = b.anio
