SELECT *, CASE WHEN regexp_full_match(
                   updated_at, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
               THEN try_cast(regexp_replace(
                   regexp_replace(if(len(updated_at) = 10, updated_at || ' 00:00', updated_at),
                                  '^(.{16})($$|[^:])', '\1:00\2'),
                   '^(.{19}[.\d]*)$$', '\1Z') AS TIMESTAMPTZ)
          END AS instant
FROM activity_feed
