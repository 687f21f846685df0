FROM bronze_prices WHERE asset = 'ZUQIX3'
