-- Kept posts (decoded, language exactly 'in') with whether their quoted and
-- retweeted statuses parse, in plain DuckDB SQL over the relation
-- decoded_messages. An embedded status parses under the same type rule as a
-- message.
WITH kept AS (
  SELECT
    p,
    try_cast(p ->> '$.CreatedAt' AS BIGINT) AS created_ms,
    p ->> '$.Text' AS text,
    p ->> '$.InReplyToScreenName' AS reply_name,
    CASE WHEN json_type(p, '$.Retweet') = 'BOOLEAN' THEN (p ->> '$.Retweet') = 'true' END AS retweet,
    p ->> '$.User.ScreenName' AS screen_name,
    p ->> '$.QuoteStatus' AS quoted_text,
    CASE WHEN json_type(p, '$.Retweet') = 'BOOLEAN' AND (p ->> '$.Retweet') = 'true'
         THEN p ->> '$.RetweetedStatus' END AS retweeted_text
  FROM decoded_messages
  WHERE decoded AND (p ->> '$.Lang') = 'in'
),
embedded AS (
  SELECT
    k.*,
    q.ok AS quoted_ok, q.author AS quoted_author, q.status AS quoted,
    r.ok AS retweeted_ok, r.author AS retweeted_author, r.status AS retweeted
  FROM kept k,
  LATERAL (
    SELECT
      coalesce(
        e IS NOT NULL AND json_type(e) = 'OBJECT'
        AND coalesce(json_type(e, '$.Favorited'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.Retweeted'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.Retweet'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND (json_type(e, '$.FavoriteCount') IS NULL OR json_type(e, '$.FavoriteCount') = 'NULL'
             OR (json_type(e, '$.FavoriteCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.FavoriteCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.RetweetCount') IS NULL OR json_type(e, '$.RetweetCount') = 'NULL'
             OR (json_type(e, '$.RetweetCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.RetweetCount' AS INTEGER) IS NOT NULL))
        AND coalesce(json_type(e, '$.User'), 'NULL') IN ('NULL', 'OBJECT')
        AND (json_type(e, '$.User.FollowersCount') IS NULL OR json_type(e, '$.User.FollowersCount') = 'NULL'
             OR (json_type(e, '$.User.FollowersCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.FollowersCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.User.FriendsCount') IS NULL OR json_type(e, '$.User.FriendsCount') = 'NULL'
             OR (json_type(e, '$.User.FriendsCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.FriendsCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.User.FavouritesCount') IS NULL OR json_type(e, '$.User.FavouritesCount') = 'NULL'
             OR (json_type(e, '$.User.FavouritesCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.FavouritesCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.User.StatusesCount') IS NULL OR json_type(e, '$.User.StatusesCount') = 'NULL'
             OR (json_type(e, '$.User.StatusesCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.StatusesCount' AS INTEGER) IS NOT NULL))
        AND coalesce(json_type(e, '$.User.Verified'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.User.Protected'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.UserMentionEntities'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$.UserMentionEntities[*]'),
                                                  lambda m: json_type(m) IN ('OBJECT', 'NULL'))), true)
        AND coalesce(json_type(e, '$.URLEntities'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$.URLEntities[*]'),
              lambda l: json_type(l) = 'NULL' OR (json_type(l) = 'OBJECT'
                AND (coalesce(json_type(l, '$.Start'), 'NULL') = 'NULL'
                     OR (json_type(l, '$.Start') IN ('UBIGINT', 'BIGINT') AND try_cast(l ->> '$.Start' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(l, '$.End'), 'NULL') = 'NULL'
                     OR (json_type(l, '$.End') IN ('UBIGINT', 'BIGINT') AND try_cast(l ->> '$.End' AS INTEGER) IS NOT NULL))))), true)
        AND coalesce(json_type(e, '$.MediaEntities'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$.MediaEntities[*]'),
              lambda m: json_type(m) = 'NULL' OR (json_type(m) = 'OBJECT'
                AND (coalesce(json_type(m, '$.VideoAspectRatioWidth'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoAspectRatioWidth') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoAspectRatioWidth' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.VideoAspectRatioHeight'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoAspectRatioHeight') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoAspectRatioHeight' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.VideoDurationMillis'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoDurationMillis') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoDurationMillis' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.Start'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.Start') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.Start' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.End'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.End') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.End' AS INTEGER) IS NOT NULL))
                AND coalesce(json_type(m, '$.VideoVariants'), 'NULL') IN ('NULL', 'OBJECT')
                AND (coalesce(json_type(m, '$.VideoVariants.Bitrate'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoVariants.Bitrate') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoVariants.Bitrate' AS INTEGER) IS NOT NULL))
                AND coalesce(json_type(m, '$.Sizes'), 'NULL') IN ('NULL', 'OBJECT')
                AND coalesce(list_bool_and(list_transform(json_extract(m, '$.Sizes.*'),
                      lambda z: json_type(z) = 'NULL' OR (json_type(z) = 'OBJECT'
                        AND (coalesce(json_type(z, '$.Resize'), 'NULL') = 'NULL'
                             OR (json_type(z, '$.Resize') IN ('UBIGINT', 'BIGINT') AND try_cast(z ->> '$.Resize' AS INTEGER) IS NOT NULL))
                        AND (coalesce(json_type(z, '$.Width'), 'NULL') = 'NULL'
                             OR (json_type(z, '$.Width') IN ('UBIGINT', 'BIGINT') AND try_cast(z ->> '$.Width' AS INTEGER) IS NOT NULL))
                        AND (coalesce(json_type(z, '$.Height'), 'NULL') = 'NULL'
                             OR (json_type(z, '$.Height') IN ('UBIGINT', 'BIGINT') AND try_cast(z ->> '$.Height' AS INTEGER) IS NOT NULL))))), true)))), true),
        false) AS ok,
      e ->> '$.User.ScreenName' AS author, e AS status
    FROM (SELECT CASE WHEN json_valid(k.quoted_text) THEN json(k.quoted_text) END AS e)
  ) q,
  LATERAL (
    SELECT
      coalesce(
        e IS NOT NULL AND json_type(e) = 'OBJECT'
        AND coalesce(json_type(e, '$.Favorited'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.Retweeted'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.Retweet'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND (json_type(e, '$.FavoriteCount') IS NULL OR json_type(e, '$.FavoriteCount') = 'NULL'
             OR (json_type(e, '$.FavoriteCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.FavoriteCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.RetweetCount') IS NULL OR json_type(e, '$.RetweetCount') = 'NULL'
             OR (json_type(e, '$.RetweetCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.RetweetCount' AS INTEGER) IS NOT NULL))
        AND coalesce(json_type(e, '$.User'), 'NULL') IN ('NULL', 'OBJECT')
        AND (json_type(e, '$.User.FollowersCount') IS NULL OR json_type(e, '$.User.FollowersCount') = 'NULL'
             OR (json_type(e, '$.User.FollowersCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.FollowersCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.User.FriendsCount') IS NULL OR json_type(e, '$.User.FriendsCount') = 'NULL'
             OR (json_type(e, '$.User.FriendsCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.FriendsCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.User.FavouritesCount') IS NULL OR json_type(e, '$.User.FavouritesCount') = 'NULL'
             OR (json_type(e, '$.User.FavouritesCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.FavouritesCount' AS INTEGER) IS NOT NULL))
        AND (json_type(e, '$.User.StatusesCount') IS NULL OR json_type(e, '$.User.StatusesCount') = 'NULL'
             OR (json_type(e, '$.User.StatusesCount') IN ('UBIGINT', 'BIGINT') AND try_cast(e ->> '$.User.StatusesCount' AS INTEGER) IS NOT NULL))
        AND coalesce(json_type(e, '$.User.Verified'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.User.Protected'), 'NULL') IN ('NULL', 'BOOLEAN')
        AND coalesce(json_type(e, '$.UserMentionEntities'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$.UserMentionEntities[*]'),
                                                  lambda m: json_type(m) IN ('OBJECT', 'NULL'))), true)
        AND coalesce(json_type(e, '$.URLEntities'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$.URLEntities[*]'),
              lambda l: json_type(l) = 'NULL' OR (json_type(l) = 'OBJECT'
                AND (coalesce(json_type(l, '$.Start'), 'NULL') = 'NULL'
                     OR (json_type(l, '$.Start') IN ('UBIGINT', 'BIGINT') AND try_cast(l ->> '$.Start' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(l, '$.End'), 'NULL') = 'NULL'
                     OR (json_type(l, '$.End') IN ('UBIGINT', 'BIGINT') AND try_cast(l ->> '$.End' AS INTEGER) IS NOT NULL))))), true)
        AND coalesce(json_type(e, '$.MediaEntities'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(list_bool_and(list_transform(json_extract(e, '$.MediaEntities[*]'),
              lambda m: json_type(m) = 'NULL' OR (json_type(m) = 'OBJECT'
                AND (coalesce(json_type(m, '$.VideoAspectRatioWidth'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoAspectRatioWidth') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoAspectRatioWidth' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.VideoAspectRatioHeight'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoAspectRatioHeight') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoAspectRatioHeight' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.VideoDurationMillis'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoDurationMillis') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoDurationMillis' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.Start'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.Start') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.Start' AS INTEGER) IS NOT NULL))
                AND (coalesce(json_type(m, '$.End'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.End') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.End' AS INTEGER) IS NOT NULL))
                AND coalesce(json_type(m, '$.VideoVariants'), 'NULL') IN ('NULL', 'OBJECT')
                AND (coalesce(json_type(m, '$.VideoVariants.Bitrate'), 'NULL') = 'NULL'
                     OR (json_type(m, '$.VideoVariants.Bitrate') IN ('UBIGINT', 'BIGINT') AND try_cast(m ->> '$.VideoVariants.Bitrate' AS INTEGER) IS NOT NULL))
                AND coalesce(json_type(m, '$.Sizes'), 'NULL') IN ('NULL', 'OBJECT')
                AND coalesce(list_bool_and(list_transform(json_extract(m, '$.Sizes.*'),
                      lambda z: json_type(z) = 'NULL' OR (json_type(z) = 'OBJECT'
                        AND (coalesce(json_type(z, '$.Resize'), 'NULL') = 'NULL'
                             OR (json_type(z, '$.Resize') IN ('UBIGINT', 'BIGINT') AND try_cast(z ->> '$.Resize' AS INTEGER) IS NOT NULL))
                        AND (coalesce(json_type(z, '$.Width'), 'NULL') = 'NULL'
                             OR (json_type(z, '$.Width') IN ('UBIGINT', 'BIGINT') AND try_cast(z ->> '$.Width' AS INTEGER) IS NOT NULL))
                        AND (coalesce(json_type(z, '$.Height'), 'NULL') = 'NULL'
                             OR (json_type(z, '$.Height') IN ('UBIGINT', 'BIGINT') AND try_cast(z ->> '$.Height' AS INTEGER) IS NOT NULL))))), true)))), true),
        false) AS ok,
      e ->> '$.User.ScreenName' AS author, e AS status
    FROM (SELECT CASE WHEN json_valid(k.retweeted_text) THEN json(k.retweeted_text) END AS e)
  ) r
)
SELECT * FROM embedded
