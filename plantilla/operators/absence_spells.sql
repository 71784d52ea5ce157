-- Unbroken runs of recorded days absent or ill, per employee.
WITH days AS (
    SELECT id_empleado, fecha, bool_and(coalesce(estado IN ('ausente', 'enfermedad'), false)) AS absent,
           coalesce(bool_or(estado = 'enfermedad'), false) AS ill
    FROM asistencia GROUP BY id_empleado, fecha
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY id_empleado ORDER BY fecha)
              - row_number() OVER (PARTITION BY id_empleado, absent ORDER BY fecha) AS run
    FROM days
)
SELECT id_empleado, min(fecha) AS inicio, max(fecha) AS fin, count(*) AS dias, count(*) FILTER (WHERE ill) AS dias_enfermedad
FROM placed WHERE absent GROUP BY id_empleado, run
