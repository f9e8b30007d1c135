SELECT symbol, band, exp(band / 1000) AS band_low,
       (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_quotes, count(*) AS band_quotes
FROM (SELECT symbol, floor(1000 * ln(bid))::BIGINT AS band FROM primary_quotes)
GROUP BY symbol, band
QUALIFY 100 * band_quotes >= symbol_quotes
