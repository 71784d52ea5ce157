-- Employees named by any request, each once, in any status.
SELECT * FROM empleados
WHERE id_empleado IN (SELECT id_empleado FROM employee_requests WHERE id_empleado IS NOT NULL)
