-- Archive rows with their dropoff and passenger texts read, or null where they are unreadable.
SELECT *,
       regexp_extract(trim(tpep_dropoff_datetime, ' '),
                      '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-]\d\d:\d\d))?$',
                      ['clock', 'shift']) AS parts,
       timezone('UTC', try_cast(parts['clock'] || coalesce(nullif(parts['shift'], ''), '+00:00')
                                AS TIMESTAMPTZ)) AS dropoff,
       try_cast(regexp_extract(trim(passenger_count, ' '), '^([+-]?\d+)(\.\d+)?$', 1) AS INTEGER)
           AS passengers
FROM legacy_trips
