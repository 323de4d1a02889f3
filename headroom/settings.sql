-- The built-in rules.
SELECT
    ['20250830'] AS excluded_change_dates,
    ['0000', '5900', '5999', '8000', '9700'] AS ignored_products,
    MAP {'USD': 26000, 'EUR': 31000} AS lc_rates,
    '1[0-7]00|3000|3500|4000|4200|4[6-8]00|6[0-9]00|7[0-5]00' AS revolving_products,
    '2[0-7]00|3100|3600|5[0-2]00|8[0-9]00|9[0-5]00|9700' AS non_revolving_products,
    false AS skip_unreadable_balances
