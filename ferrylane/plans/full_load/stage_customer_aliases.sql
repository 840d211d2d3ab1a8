SELECT cust_no, survivor_cust_no, group_size FROM {{validated_customers}} WHERE NOT rejected
