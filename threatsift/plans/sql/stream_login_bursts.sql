SELECT * FROM login_bursts
