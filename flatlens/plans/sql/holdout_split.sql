SELECT task, id, target_rub, split FROM split_listings
