-- Each distinct response with its entries as text, or null if the body has the wrong shape.
WITH parsed AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses
), prepared AS (
    SELECT *,
           coalesce(if(try_cast((doc -> 'price_close')::VARCHAR AS DOUBLE) = 0, NULL,
                       doc ->> 'price_close'),
                    if(try_cast((doc -> 'close')::VARCHAR AS DOUBLE) = 0, NULL, doc ->> 'close'),
                    doc ->> 'price') AS gold_price,
           CASE WHEN feed = 'gold_csv' THEN list_transform(
               regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^\r\n])+'),
               lambda l: list_transform(regexp_extract_all(l || ',', '(("[^"]*")+|[^,]*),', 1),
                                        lambda cell: trim(cell, '"')))
           END AS sheet
    FROM parsed
)
SELECT response_id, feed, status, fetched_at, if(feed LIKE 'fx%', base, '') AS base,
       CASE
           WHEN feed = 'fx_daily' AND json_type(doc) = 'ARRAY' THEN
               [{series: quote, period: request_date::VARCHAR, value: e ->> 'rate'}
                FOR e IN json_extract(doc, '$[*]')[:1]]
           WHEN feed = 'fx_range' AND json_type(doc) = 'ARRAY' THEN
               [{series: quote, period: e ->> 'date', value: e ->> 'rate'}
                FOR e IN json_extract(doc, '$[*]')]
           WHEN feed IN ('index_daily', 'index_range') AND json_type(doc) = 'OBJECT' THEN
               CASE WHEN (doc -> 'success')::VARCHAR IS DISTINCT FROM 'true'
                         OR (doc ->> 'history') IS NULL THEN []
                    WHEN json_type(doc, '$.history') = 'ARRAY' THEN
                        [{series: country, period: e ->> 'date', value: e ->> 'value'}
                         FOR e IN json_extract(doc, '$.history[*]')]
               END
           WHEN feed = 'gold_daily' AND json_type(doc) = 'OBJECT' THEN
               if(json_exists(doc, '$.error') OR gold_price IS NULL, [],
                  [{series: 'XAU', period: request_date::VARCHAR, value: gold_price}])
           WHEN feed = 'gold_csv' AND list_has_all(sheet[1], ['Date', 'Close']) THEN
               list_filter([{series: 'XAU', period: cells[list_position(sheet[1], 'Date')],
                             value: cells[list_position(sheet[1], 'Close')]}
                            FOR cells IN sheet[2:]],
                           lambda e: e.period <> '' AND e.value <> '')
           WHEN feed IN ('inflation', 'deposit') AND json_type(doc) = 'ARRAY' THEN
               CASE WHEN (doc ->> '$[1]') IS NULL THEN []
                    WHEN json_type(doc, '$[1]') = 'ARRAY' THEN
                        [{series: e ->> '$.country.id', period: e ->> 'date', value: e ->> 'value'}
                         FOR e IN json_extract(doc, '$[1][*]') IF (e ->> 'value') IS NOT NULL]
               END
       END AS entries
FROM prepared
