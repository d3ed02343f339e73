-- Every raw row, with its typed values beside the text they were read from.
WITH shaped AS (
    SELECT *,
        try(regexp_extract(
            COLUMNS('^((?:valor|area|proporcao|base|testada|fracao|acc)_.*)'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        )::DECIMAL(38, 18)) AS 'n_\1',
        regexp_extract(
            data_transacao,
            '^[\s\v]*(\d{4}(-\d\d?-|/\d\d?/)\d\d?)([ T]\d\d:\d\d:\d\d(\.\d+)?)?[\s\v]*$', 1
        ) AS day_text
    FROM raw_transactions
)
SELECT *,
    try(n_valor_transacao::DECIMAL(18, 2)) AS price,
    try(day_text::DATE) AS sold_on,
    nullif(try(n_valor_venal_referencia::DECIMAL(18, 2)), 0) AS assessed,
    try(n_proporcao_transmitida_pct::DECIMAL(5, 2)) AS share_pct,
    nullif(try(n_valor_venal_proporcional::DECIMAL(18, 2)), 0) AS assessed_share,
    try(n_base_calculo::DECIMAL(18, 2)) AS tax_base,
    try(n_valor_financiado::DECIMAL(18, 2)) AS loan,
    try(n_area_terreno_m2::DECIMAL(12, 2)) AS land_area,
    try(n_testada_m::DECIMAL(10, 2)) AS frontage,
    try(n_fracao_ideal::DECIMAL(10, 6)) AS land_fraction,
    try(n_area_construida_m2::DECIMAL(12, 2)) AS built_area,
    try(n_acc_iptu::DECIMAL(10, 0)::INTEGER) AS built_in
FROM shaped
