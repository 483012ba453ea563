SELECT ticker, item::INT AS item_no, coalesce(substring(article.title, 1, 200), '') AS title,
       coalesce(article.publisher, '') AS publisher, to_timestamp(nullif(article.publish_time, 0)) AS published,
       0.5::DOUBLE AS sentiment
FROM (SELECT ticker, generate_subscripts(news, 1) AS item, unnest(news) AS article FROM companies)
WHERE item <= 5 AND article IS NOT NULL
