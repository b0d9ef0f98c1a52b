FROM ({{recipes/customers_not_served_at_home}}) WHERE country <> rep_country
