-- Employees named by deactivation requests, with their previous status.
SELECT e.id_empleado, e.estado AS estado_anterior, 'inactivo' AS estado
FROM empleados e
WHERE e.id_empleado IN (SELECT id_empleado FROM employee_requests WHERE accion = 'eliminar' AND id_empleado IS NOT NULL)
