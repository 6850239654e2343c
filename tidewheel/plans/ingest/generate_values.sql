SELECT seq,
       ('0x' || md5('42:' || seq)[:8])::BIGINT % 100 AS v,
       ('0x' || md5('43:' || seq)[:8])::BIGINT % 10 AS digit,
       1::BIGINT AS ones,
       2::BIGINT AS twos
FROM (SELECT row_number() OVER () - 1 AS seq FROM readings)
