-- The first known city that each store's address names.
SELECT
    store_id,
    coalesce(
        [name FOR name IN ['Москва', 'Санкт-Петербург', 'Казань']
            IF contains(store_address, name)][1],
        'Неизвестно'
    ) AS city
FROM norm_stores
