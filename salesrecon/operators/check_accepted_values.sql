-- Rep rows whose region is set but not exactly North, South or Central.
WITH stored AS (
    SELECT DISTINCT sheet, row_no, kinds, cells
    FROM master_rows
    WHERE sheet = 'Reps' AND row_no >= 2
)
SELECT
    row_no AS source_row,
    trim(cells[1], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS rep_code,
    cells[3] AS region
FROM stored
WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0
  AND cells[3] IS NOT NULL
  AND cells[3] NOT IN ('North', 'South', 'Central')
