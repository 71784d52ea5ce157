-- Employees whose status is exactly 'activo'.
SELECT count(*) AS total FROM empleados WHERE estado = 'activo'
