-- Every record of the view tweet_records with its decoded payload, stated in
-- plain DuckDB SQL to cross-check the Spark jobs with another engine. A message
-- decodes when it is UTF-8 JSON whose root object holds a payload object and
-- every declared field has its declared JSON type: integers in range,
-- booleans, objects, and arrays (of objects where entities are declared).
WITH msg AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt FROM tweet_records
),
doc AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json(txt) END AS j FROM msg
),
payload AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.payload') = 'OBJECT'
                 THEN j -> '$.payload' END AS p
  FROM doc
),
checked AS (
  SELECT *, p IS NOT NULL AND (
    (json_type(p, '$.CreatedAt') IS NULL OR json_type(p, '$.CreatedAt') = 'NULL'
         OR (json_type(p, '$.CreatedAt') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.CreatedAt' AS BIGINT) IS NOT NULL))
    AND (json_type(p, '$.FavoriteCount') IS NULL OR json_type(p, '$.FavoriteCount') = 'NULL'
         OR (json_type(p, '$.FavoriteCount') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.FavoriteCount' AS INTEGER) IS NOT NULL))
    AND (json_type(p, '$.RetweetCount') IS NULL OR json_type(p, '$.RetweetCount') = 'NULL'
         OR (json_type(p, '$.RetweetCount') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.RetweetCount' AS INTEGER) IS NOT NULL))
    AND coalesce(json_type(p, '$.Favorited'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(p, '$.Retweeted'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(p, '$.Retweet'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(p, '$.User'), 'NULL') IN ('NULL', 'OBJECT')
    AND (json_type(p, '$.User.FollowersCount') IS NULL OR json_type(p, '$.User.FollowersCount') = 'NULL'
         OR (json_type(p, '$.User.FollowersCount') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.User.FollowersCount' AS INTEGER) IS NOT NULL))
    AND (json_type(p, '$.User.FriendsCount') IS NULL OR json_type(p, '$.User.FriendsCount') = 'NULL'
         OR (json_type(p, '$.User.FriendsCount') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.User.FriendsCount' AS INTEGER) IS NOT NULL))
    AND (json_type(p, '$.User.FavouritesCount') IS NULL OR json_type(p, '$.User.FavouritesCount') = 'NULL'
         OR (json_type(p, '$.User.FavouritesCount') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.User.FavouritesCount' AS INTEGER) IS NOT NULL))
    AND (json_type(p, '$.User.StatusesCount') IS NULL OR json_type(p, '$.User.StatusesCount') = 'NULL'
         OR (json_type(p, '$.User.StatusesCount') IN ('UBIGINT', 'BIGINT') AND try_cast(p ->> '$.User.StatusesCount' AS INTEGER) IS NOT NULL))
    AND coalesce(json_type(p, '$.User.Verified'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(p, '$.User.Protected'), 'NULL') IN ('NULL', 'BOOLEAN')
    AND coalesce(json_type(p, '$.UserMentionEntities'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(list_bool_and(list_transform(json_extract(p, '$.UserMentionEntities[*]'),
                                              lambda m: json_type(m) IN ('OBJECT', 'NULL'))), true)
    AND coalesce(json_type(p, '$.Contributors'), 'NULL') IN ('NULL', 'ARRAY')
  ) AS ok
  FROM payload
)
SELECT topic, "partition", "offset", "timestamp", value, coalesce(ok, false) AS decoded,
       CASE WHEN ok THEN p END AS p
FROM checked
