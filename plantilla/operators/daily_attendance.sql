-- One day's attendance with employee name, code and position, in name order.
SELECT a.*,
       e.nombres || ' ' || e.apellidos AS empleado,
       e.codigo_empleado,
       p.nombre AS puesto,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(e.nombres))),
                                   lower(strip_accents(rtrim(e.apellidos))),
                                   a.id_asistencia) AS orden
FROM asistencia a
JOIN empleados e ON e.id_empleado = a.id_empleado
LEFT JOIN puestos p ON p.id_puesto = e.id_puesto
WHERE a.fecha = DATE '2024-03-15'
