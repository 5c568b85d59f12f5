-- Each product's first price: earliest date, then earliest row.
WITH ws AS (
    -- the white-space characters stripped from codes and typed values
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
stored AS (
    SELECT DISTINCT sheet, row_no, kinds, cells
    FROM master_rows
    WHERE sheet = 'Products' AND row_no >= 2
),
typed AS (
    SELECT
        trim(cells[1], (SELECT chars FROM ws)) AS product_code,
        cells[2] AS product_name,
        cells[3] AS category,
        TRY_CAST(trim(cells[4], (SELECT chars FROM ws)) AS DECIMAL(10, 2)) AS unit_price,
        CASE
            WHEN substring(kinds, 5, 1) = 'd'
                THEN TRY_CAST(substring(cells[5], 1, 10) AS DATE)
            WHEN regexp_matches(substring(trim(cells[5], (SELECT chars FROM ws)), 1, 10),
                                '^\d{4}-\d{2}-\d{2}$')
                THEN TRY_CAST(substring(trim(cells[5], (SELECT chars FROM ws)), 1, 10) AS DATE)
        END AS effective_from,
        row_no AS source_row
    FROM stored
    WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0
),
products AS (
    SELECT * FROM typed WHERE unit_price IS NOT NULL AND effective_from IS NOT NULL
)
SELECT product_code, unit_price AS legacy_price, source_row AS legacy_row
FROM products
QUALIFY row_number() OVER (
    PARTITION BY product_code ORDER BY effective_from, source_row
) = 1
