-- Customer ids held by more than one profile row.
select customer_id, count(*) as rows from {{customer_360}} as p
where customer_id is not null group by customer_id having count(*) > 1
