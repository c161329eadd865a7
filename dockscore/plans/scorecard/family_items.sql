-- uses: active_items
SELECT * FROM active_items WHERE family = 'APPLE'
