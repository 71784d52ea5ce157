-- Rows of the report day's attendance listing.
SELECT count(*) AS total
FROM asistencia a
WHERE a.fecha = DATE '2024-03-15' AND a.id_empleado IN (SELECT id_empleado FROM empleados)
