-- Each department's monthly earnings explained by the month before.
WITH paid AS (
    SELECT id_empleado, anio * 12 + mes - 1 AS m, sum(coalesce(total_ingresos, 0)) AS t,
           sum(coalesce(salario_ordinario, 0)) AS s, sum(coalesce(horas_extra_pago, 0)) AS h
    FROM nomina GROUP BY ALL
), months AS (
    SELECT DISTINCT m FROM paid WHERE m > (SELECT min(m) FROM paid)
), sides AS (
    SELECT x.m, coalesce(a.id_empleado, b.id_empleado) AS id_empleado, a.t, a.s, a.h, b.t AS t0, b.s AS s0, b.h AS h0
    FROM months x
    JOIN (SELECT DISTINCT id_empleado FROM paid) e ON true
    LEFT JOIN paid a ON a.m = x.m AND a.id_empleado = e.id_empleado
    LEFT JOIN paid b ON b.m = x.m - 1 AND b.id_empleado = e.id_empleado
    WHERE a.m IS NOT NULL OR b.m IS NOT NULL
)
SELECT p.id_departamento, CAST(x.m // 12 AS INTEGER) AS anio, CAST(x.m % 12 + 1 AS INTEGER) AS mes,
       CAST(coalesce(sum(t0), 0) AS DECIMAL(26, 2)) AS ingresos_anterior,
       CAST(coalesce(sum(t) FILTER (WHERE t0 IS NULL), 0) AS DECIMAL(26, 2)) AS entradas,
       CAST(coalesce(sum(t0) FILTER (WHERE t IS NULL), 0) AS DECIMAL(26, 2)) AS salidas,
       CAST(coalesce(sum(s - s0), 0) AS DECIMAL(26, 2)) AS cambio_salario,
       CAST(coalesce(sum(h - h0), 0) AS DECIMAL(26, 2)) AS cambio_horas_extra,
       CAST(coalesce(sum(t - t0 - (s - s0) - (h - h0)), 0) AS DECIMAL(26, 2)) AS cambio_otros,
       CAST(coalesce(sum(t), 0) AS DECIMAL(26, 2)) AS ingresos
FROM sides x LEFT JOIN empleados e ON e.id_empleado = x.id_empleado LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
GROUP BY p.id_departamento, x.m
