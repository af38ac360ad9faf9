-- Every readable date text of the tables, with its wall-clock time and its offset in minutes.
WITH parts AS (
    SELECT text, regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'offset_h', 'offset_m']) AS p
    FROM (SELECT last_update AS text FROM listings
          UNION SELECT list_date FROM listings
          UNION SELECT last_update FROM staged_properties)
), numbers AS (
    SELECT text, try_cast(p.day AS DATE) AS day, ('0' || p.h)::INT AS h, ('0' || p.m)::INT AS m,
           ('0' || p.s)::INT AS s, rpad(p.fraction, 6, '0')::INT AS micros, if(p.sign = '-', -1, 1) AS sign,
           ('0' || p.offset_h)::INT AS offset_h, ('0' || p.offset_m)::INT AS offset_m
    FROM parts
    WHERE p.day >= '0001'
)
SELECT text, day + to_seconds(3600 * h + 60 * m + s) + to_microseconds(micros) AS wall_time,
       sign * (60 * offset_h + offset_m) AS offset_minutes
FROM numbers
WHERE day IS NOT NULL AND h < 24 AND m < 60 AND s < 60 AND offset_m < 60 AND 60 * offset_h + offset_m <= 1080
