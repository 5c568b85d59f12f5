-- Every stored row of every Raw tab, first six cells, copies of a stored row once.
SELECT DISTINCT
    regexp_extract(workbook, '([^/]+?)(?:\.xlsx)?$', 1) AS book,
    regexp_extract(sheet, '^Raw - (\d{4}-\d{2})$', 1) AS month,
    sheet AS source,
    row_no AS source_row,
    substring(kinds, 1, 6) AS kinds,
    cells[1:6] AS cells
FROM tab_rows
WHERE regexp_matches(sheet, '^Raw - (\d{4}-\d{2})$')
