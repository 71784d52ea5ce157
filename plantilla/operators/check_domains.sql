-- Missing required values, enum values outside their set and over-long texts.
SELECT 'departamentos' AS tabla, CAST(id_departamento AS BIGINT) AS id_fila, 'fecha_creacion' AS columna, 'nulo' AS regla FROM departamentos WHERE fecha_creacion IS NULL
UNION ALL
SELECT 'departamentos' AS tabla, CAST(id_departamento AS BIGINT) AS id_fila, 'id_departamento' AS columna, 'nulo' AS regla FROM departamentos WHERE id_departamento IS NULL
UNION ALL
SELECT 'departamentos' AS tabla, CAST(id_departamento AS BIGINT) AS id_fila, 'nombre' AS columna, 'nulo' AS regla FROM departamentos WHERE nombre IS NULL
UNION ALL
SELECT 'departamentos', CAST(id_departamento AS BIGINT), 'estado', 'enum' FROM departamentos WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo')
UNION ALL
SELECT 'departamentos', CAST(id_departamento AS BIGINT), 'nombre', 'longitud' FROM departamentos WHERE length(nombre) > 100
UNION ALL
SELECT 'puestos' AS tabla, CAST(id_puesto AS BIGINT) AS id_fila, 'fecha_creacion' AS columna, 'nulo' AS regla FROM puestos WHERE fecha_creacion IS NULL
UNION ALL
SELECT 'puestos' AS tabla, CAST(id_puesto AS BIGINT) AS id_fila, 'id_puesto' AS columna, 'nulo' AS regla FROM puestos WHERE id_puesto IS NULL
UNION ALL
SELECT 'puestos' AS tabla, CAST(id_puesto AS BIGINT) AS id_fila, 'nombre' AS columna, 'nulo' AS regla FROM puestos WHERE nombre IS NULL
UNION ALL
SELECT 'puestos' AS tabla, CAST(id_puesto AS BIGINT) AS id_fila, 'salario_base' AS columna, 'nulo' AS regla FROM puestos WHERE salario_base IS NULL
UNION ALL
SELECT 'puestos', CAST(id_puesto AS BIGINT), 'estado', 'enum' FROM puestos WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo')
UNION ALL
SELECT 'puestos', CAST(id_puesto AS BIGINT), 'nombre', 'longitud' FROM puestos WHERE length(nombre) > 100
UNION ALL
SELECT 'roles' AS tabla, CAST(id_rol AS BIGINT) AS id_fila, 'fecha_creacion' AS columna, 'nulo' AS regla FROM roles WHERE fecha_creacion IS NULL
UNION ALL
SELECT 'roles' AS tabla, CAST(id_rol AS BIGINT) AS id_fila, 'id_rol' AS columna, 'nulo' AS regla FROM roles WHERE id_rol IS NULL
UNION ALL
SELECT 'roles' AS tabla, CAST(id_rol AS BIGINT) AS id_fila, 'nivel_acceso' AS columna, 'nulo' AS regla FROM roles WHERE nivel_acceso IS NULL
UNION ALL
SELECT 'roles' AS tabla, CAST(id_rol AS BIGINT) AS id_fila, 'nombre' AS columna, 'nulo' AS regla FROM roles WHERE nombre IS NULL
UNION ALL
SELECT 'roles', CAST(id_rol AS BIGINT), 'estado', 'enum' FROM roles WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo')
UNION ALL
SELECT 'roles', CAST(id_rol AS BIGINT), 'nombre', 'longitud' FROM roles WHERE length(nombre) > 50
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'apellidos' AS columna, 'nulo' AS regla FROM empleados WHERE apellidos IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'codigo_empleado' AS columna, 'nulo' AS regla FROM empleados WHERE codigo_empleado IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'dpi' AS columna, 'nulo' AS regla FROM empleados WHERE dpi IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'fecha_creacion' AS columna, 'nulo' AS regla FROM empleados WHERE fecha_creacion IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'fecha_ingreso' AS columna, 'nulo' AS regla FROM empleados WHERE fecha_ingreso IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'fecha_modificacion' AS columna, 'nulo' AS regla FROM empleados WHERE fecha_modificacion IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'id_empleado' AS columna, 'nulo' AS regla FROM empleados WHERE id_empleado IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'nombres' AS columna, 'nulo' AS regla FROM empleados WHERE nombres IS NULL
UNION ALL
SELECT 'empleados' AS tabla, CAST(id_empleado AS BIGINT) AS id_fila, 'salario_base' AS columna, 'nulo' AS regla FROM empleados WHERE salario_base IS NULL
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'estado', 'enum' FROM empleados WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo', 'suspendido', 'finiquitado')
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'sexo', 'enum' FROM empleados WHERE sexo IS NOT NULL AND sexo NOT IN ('M', 'F')
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'estado_civil', 'enum' FROM empleados WHERE estado_civil IS NOT NULL AND estado_civil NOT IN ('soltero', 'casado', 'divorciado', 'viudo', 'union_hecho')
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'codigo_empleado', 'longitud' FROM empleados WHERE length(codigo_empleado) > 20
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'dpi', 'longitud' FROM empleados WHERE length(dpi) > 20
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'numero_igss', 'longitud' FROM empleados WHERE length(numero_igss) > 20
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'numero_irtra', 'longitud' FROM empleados WHERE length(numero_irtra) > 20
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'nit', 'longitud' FROM empleados WHERE length(nit) > 15
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'telefono', 'longitud' FROM empleados WHERE length(telefono) > 15
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'numero_cuenta_bancaria', 'longitud' FROM empleados WHERE length(numero_cuenta_bancaria) > 30
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'banco', 'longitud' FROM empleados WHERE length(banco) > 50
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'email', 'longitud' FROM empleados WHERE length(email) > 100
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'nombres', 'longitud' FROM empleados WHERE length(nombres) > 100
UNION ALL
SELECT 'empleados', CAST(id_empleado AS BIGINT), 'apellidos', 'longitud' FROM empleados WHERE length(apellidos) > 100
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'email' AS columna, 'nulo' AS regla FROM usuarios WHERE email IS NULL
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'fecha_creacion' AS columna, 'nulo' AS regla FROM usuarios WHERE fecha_creacion IS NULL
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'fecha_modificacion' AS columna, 'nulo' AS regla FROM usuarios WHERE fecha_modificacion IS NULL
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'id_rol' AS columna, 'nulo' AS regla FROM usuarios WHERE id_rol IS NULL
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'id_usuario' AS columna, 'nulo' AS regla FROM usuarios WHERE id_usuario IS NULL
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'password_hash' AS columna, 'nulo' AS regla FROM usuarios WHERE password_hash IS NULL
UNION ALL
SELECT 'usuarios' AS tabla, CAST(id_usuario AS BIGINT) AS id_fila, 'username' AS columna, 'nulo' AS regla FROM usuarios WHERE username IS NULL
UNION ALL
SELECT 'usuarios', CAST(id_usuario AS BIGINT), 'estado', 'enum' FROM usuarios WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo', 'bloqueado', 'pendiente')
UNION ALL
SELECT 'usuarios', CAST(id_usuario AS BIGINT), 'username', 'longitud' FROM usuarios WHERE length(username) > 50
UNION ALL
SELECT 'usuarios', CAST(id_usuario AS BIGINT), 'email', 'longitud' FROM usuarios WHERE length(email) > 100
UNION ALL
SELECT 'usuarios', CAST(id_usuario AS BIGINT), 'password_hash', 'longitud' FROM usuarios WHERE length(password_hash) > 255
UNION ALL
SELECT 'asistencia' AS tabla, CAST(id_asistencia AS BIGINT) AS id_fila, 'fecha' AS columna, 'nulo' AS regla FROM asistencia WHERE fecha IS NULL
UNION ALL
SELECT 'asistencia' AS tabla, CAST(id_asistencia AS BIGINT) AS id_fila, 'fecha_registro' AS columna, 'nulo' AS regla FROM asistencia WHERE fecha_registro IS NULL
UNION ALL
SELECT 'asistencia' AS tabla, CAST(id_asistencia AS BIGINT) AS id_fila, 'id_asistencia' AS columna, 'nulo' AS regla FROM asistencia WHERE id_asistencia IS NULL
UNION ALL
SELECT 'asistencia' AS tabla, CAST(id_asistencia AS BIGINT) AS id_fila, 'id_empleado' AS columna, 'nulo' AS regla FROM asistencia WHERE id_empleado IS NULL
UNION ALL
SELECT 'asistencia', CAST(id_asistencia AS BIGINT), 'estado', 'enum' FROM asistencia WHERE estado IS NOT NULL AND estado NOT IN ('presente', 'ausente', 'tardanza', 'permiso', 'vacaciones', 'enfermedad')
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'anio' AS columna, 'nulo' AS regla FROM nomina WHERE anio IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'dias_trabajados' AS columna, 'nulo' AS regla FROM nomina WHERE dias_trabajados IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'fecha_calculo' AS columna, 'nulo' AS regla FROM nomina WHERE fecha_calculo IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'id_empleado' AS columna, 'nulo' AS regla FROM nomina WHERE id_empleado IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'id_nomina' AS columna, 'nulo' AS regla FROM nomina WHERE id_nomina IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'mes' AS columna, 'nulo' AS regla FROM nomina WHERE mes IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'salario_liquido' AS columna, 'nulo' AS regla FROM nomina WHERE salario_liquido IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'salario_ordinario' AS columna, 'nulo' AS regla FROM nomina WHERE salario_ordinario IS NULL
UNION ALL
SELECT 'nomina' AS tabla, CAST(id_nomina AS BIGINT) AS id_fila, 'total_ingresos' AS columna, 'nulo' AS regla FROM nomina WHERE total_ingresos IS NULL
UNION ALL
SELECT 'nomina', CAST(id_nomina AS BIGINT), 'estado', 'enum' FROM nomina WHERE estado IS NOT NULL AND estado NOT IN ('borrador', 'calculado', 'pagado')
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'anio' AS columna, 'nulo' AS regla FROM bono_14 WHERE anio IS NULL
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'fecha_calculo' AS columna, 'nulo' AS regla FROM bono_14 WHERE fecha_calculo IS NULL
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'id_bono14' AS columna, 'nulo' AS regla FROM bono_14 WHERE id_bono14 IS NULL
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'id_empleado' AS columna, 'nulo' AS regla FROM bono_14 WHERE id_empleado IS NULL
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'meses_trabajados' AS columna, 'nulo' AS regla FROM bono_14 WHERE meses_trabajados IS NULL
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'monto_bono' AS columna, 'nulo' AS regla FROM bono_14 WHERE monto_bono IS NULL
UNION ALL
SELECT 'bono_14' AS tabla, CAST(id_bono14 AS BIGINT) AS id_fila, 'salario_promedio' AS columna, 'nulo' AS regla FROM bono_14 WHERE salario_promedio IS NULL
UNION ALL
SELECT 'bono_14', CAST(id_bono14 AS BIGINT), 'estado', 'enum' FROM bono_14 WHERE estado IS NOT NULL AND estado NOT IN ('calculado', 'pagado')
