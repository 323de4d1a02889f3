SELECT
    ['20250901', '20251231'] AS excluded_change_dates,
    ['0000', '5999', '8000', '9700'] AS ignored_products,
    MAP {'USD': 26350, 'EUR': 30800, 'JPY': 170} AS lc_rates,
    '1[0-7]00|3000|3500|4000|4200|4400|4[6-8]00|6[0-9]00|7[0-5]00' AS revolving_products,
    '2[0-7]00|3100|3300|3600|3700|5[0-2]00|8[0-9]00|9[0-5]00|9700' AS non_revolving_products,
    true AS skip_unreadable_balances
