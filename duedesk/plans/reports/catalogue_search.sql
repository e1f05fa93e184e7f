SELECT * FROM catalogue
WHERE contains(lower(item_title), 'the ')
ORDER BY year_of_publication DESC, item_id
