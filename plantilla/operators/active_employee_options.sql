-- Active employees as picker options, in name order.
SELECT id_empleado, codigo_empleado, nombres || ' ' || apellidos AS nombre_completo,
       codigo_empleado || ' - ' || nombres || ' ' || apellidos AS etiqueta,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(nombres))),
                                   lower(strip_accents(rtrim(apellidos))), id_empleado) AS orden
FROM empleados
WHERE estado = 'activo'
