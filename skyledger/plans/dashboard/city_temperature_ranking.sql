-- uses: stream_city_ranking
SELECT * EXCLUDE (readings) FROM stream_city_ranking
