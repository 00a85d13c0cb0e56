-- Every cell of the export that is not null, as text.
SELECT column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM order_export) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
