-- Years of service of every employee at 2024-06-30, to two decimals.
WITH base AS (
    SELECT id_empleado, datediff('day', fecha_ingreso, DATE '2024-06-30') AS dias FROM empleados
), cents AS (
    SELECT id_empleado, sign(dias) * ((2 * abs(dias) * 400 + 1461) // 2922) AS c FROM base
)
SELECT id_empleado,
       CASE WHEN abs(c) < 10000
            THEN CAST(CAST(c AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(4, 2)) END AS anios
FROM cents
