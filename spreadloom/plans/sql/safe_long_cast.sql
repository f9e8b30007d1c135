SELECT seq, vol, coalesce(try_cast(trunc(vol) AS BIGINT), 0) AS volume FROM primary_ticks
