with facts as (
    select distinct user_id, movie_id, rating, date_trunc('month', make_timestamp(ts * 1000000)) as month
    from ratings
    where movie_id is not null and rating is not null and ts is not null
),
numbered as (select user_id, dense_rank() over (order by movie_id, rating, month) as fact from facts),
held as (select user_id, fact, count(*) over (partition by fact) as holders from numbered),
users as (
    select user_id, count(*) as n_facts, count(*) filter (where holders = 1) as n_unique
    from held
    group by user_id
),
pairs as (
    select user_id, a.fact as a, b.fact as b
    from users join held a using (user_id) join held b using (user_id)
    where n_unique = 0 and a.fact < b.fact
),
shared as (
    select p.user_id, p.a, p.b
    from pairs p
    join held x on x.fact = p.a and x.user_id <> p.user_id
    join held y on y.fact = p.b and y.user_id = x.user_id
),
singled as (select distinct user_id from (select * from pairs except select * from shared))
select user_id, n_facts, n_unique,
       case when n_unique > 0 then 1 when user_id in (select user_id from singled) then 2 end::int as facts_needed
from users
