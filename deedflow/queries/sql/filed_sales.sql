-- The sales with the first day of the month that their sheet's name stands for, if any.
SELECT *,
    make_date(
        try(regexp_extract(source_sheet, '^[A-Z]{3}-(\d{4})$', 1)::INT),
        list_position(
            ['JAN', 'FEV', 'MAR', 'ABR', 'MAI', 'JUN', 'JUL', 'AGO', 'SET', 'OUT', 'NOV', 'DEZ'],
            source_sheet[:3]
        ),
        1
    ) AS filed_in
FROM ${valid_sales}
