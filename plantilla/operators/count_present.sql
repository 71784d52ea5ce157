-- Attendance rows of the report day marked present.
SELECT count(*) AS total FROM asistencia WHERE fecha = DATE '2024-03-15' AND estado = 'presente'
