-- The outcome that the department forecast predicts.
SELECT * FROM ${department_days} WHERE date_id >= DATE '2026-05-16'
